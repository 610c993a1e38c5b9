{_sharedkeys}
