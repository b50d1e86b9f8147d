"""Composite jobs: backlog, checkpoints, publication, reports and audits."""
