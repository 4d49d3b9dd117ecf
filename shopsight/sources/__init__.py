"""Reading and writing the shop's tables, result tables, key-value stores and topics."""
