"""``DataFrame -> DataFrame`` transforms of the ledger and its layers."""
