"""Identity resolution. Rosters have no person ID, only names that may be shared or misspelled."""
