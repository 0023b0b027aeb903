"""Jobs that load raw or remote data into typed staging tables."""
