SELECT * FROM spend_rank ORDER BY spend_rank
