"""Accounts, roles and the registrar's class rosters."""
