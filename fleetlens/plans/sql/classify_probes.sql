{_classified}
