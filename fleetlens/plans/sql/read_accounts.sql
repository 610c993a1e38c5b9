{_accounts}
