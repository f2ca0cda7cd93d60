"""DataFrame -> DataFrame operators for audit, login, syslog and sales data."""
