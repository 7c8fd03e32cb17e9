"""The calendar dimension and reports that join facts to it."""
