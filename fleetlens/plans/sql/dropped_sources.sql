{_dropped}
