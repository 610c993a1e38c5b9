{_drifted}
