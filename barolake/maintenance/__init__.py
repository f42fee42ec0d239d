"""Idempotent batch jobs for table maintenance. They are safe to rerun after an interruption."""
