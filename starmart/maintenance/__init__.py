"""Warehouse maintenance: appending trades, upserting customers, reassigning accounts and rebuilding."""
