"""Retail warehouse: cleaning, validation, star schema loading and reporting for the shop's five feeds."""
