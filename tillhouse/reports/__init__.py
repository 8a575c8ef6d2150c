"""Read-only reports. Join keys match exactly; refunds and re-entered sales count as normal rows."""
