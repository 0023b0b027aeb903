"""Multi-step pipelines that define which tables are loaded, in which order, and how an interrupted run resumes."""
