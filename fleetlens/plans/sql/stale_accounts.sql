{_stale}
