{{clean_transactions}}
