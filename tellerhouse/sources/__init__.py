"""Readers that turn database tables, text files and workbooks into validated rows."""
