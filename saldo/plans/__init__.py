"""Jobs that write to the warehouse: loads, mart refreshes, reports and the month-end close."""
