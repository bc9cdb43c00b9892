SELECT DISTINCT * FROM valued_transactions
