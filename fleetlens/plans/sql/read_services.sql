{_services}
