"""Reports built on the warehouse tables.

Reports that need match attributes pre-aggregate deliveries by match and player or team. A match's
deliveries are co-located, so almost all of this aggregation happens before the shuffle. The join
with the match table, which grows with the data, then shuffles only a small fraction of the rows.
"""
