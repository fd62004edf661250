"""Scratch tables and idempotent writes on the cluster's shared file system."""
