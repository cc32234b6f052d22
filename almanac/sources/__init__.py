"""Readers for the landed logs and the caller-supplied upstream service."""
