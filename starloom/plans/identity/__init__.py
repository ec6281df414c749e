"""Entity resolution: find the records, numbers and spellings that refer to the same customer or country."""
