"""Business reports over the operational and warehouse models, and the denormalized view for BI tools."""
