"""Reconciliation reports for teams migrating from single-database load scripts."""
