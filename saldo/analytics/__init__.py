"""Posting and balance analytics beyond the regulatory report."""
