SELECT account_id, current_balance, overdraft_limit, available_balance FROM stg_accounts
