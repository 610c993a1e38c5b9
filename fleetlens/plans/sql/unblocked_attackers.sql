{_unblocked}
