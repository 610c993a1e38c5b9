{_running}
