"""Alert rule tuning, alert response and alert log auditing."""
