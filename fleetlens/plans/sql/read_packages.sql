{_packages}
