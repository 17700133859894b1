"""Batch jobs that land the ledger into the bronze, silver and gold layers."""
