"""Readers and writers of the raw ledger and of the layered datamart."""
