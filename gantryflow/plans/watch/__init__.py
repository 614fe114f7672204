"""Queries about specific vehicles: watchlisted plates, their companion vehicles, and speeding vehicles."""
