"""Data quality: the pipeline's quality gate, and audits that identify and locate data issues."""
