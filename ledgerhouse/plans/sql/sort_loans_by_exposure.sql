SELECT * FROM exposure_rank ORDER BY exposure_rank
