"""Table operators: typing, latest-row selection, parcel state and enrichment."""
