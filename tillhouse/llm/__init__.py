"""Text preprocessing for language model training: filtering, deduplication, decontamination, packing and sharding.

The operators take documents as a DataFrame with the columns `doc_id` (bigint) and `text`. Nothing else in the
library depends on this package.
"""
