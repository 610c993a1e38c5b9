{_targets}
