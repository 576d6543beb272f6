"""Account maintenance: search, lookup, staff edits and the spreadsheet export."""
