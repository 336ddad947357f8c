"""Trade order jobs for the ERP's API, flat export and pivot export."""
