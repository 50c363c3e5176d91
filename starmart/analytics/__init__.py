"""Warehouse analytics: activity, customers, holdings, prices and risk."""
