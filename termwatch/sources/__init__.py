"""Readers for deliveries and uploads, and writers for job output."""
