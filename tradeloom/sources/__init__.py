"""Readers for landed tables, text and CSV files, workbooks, emails, archives and tables with schema drift."""
