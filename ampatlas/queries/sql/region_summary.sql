SELECT * EXCLUDE (snapshot) FROM region_summaries WHERE snapshot = 'first'
