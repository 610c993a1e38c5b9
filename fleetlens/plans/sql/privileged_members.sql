{_privileged}
