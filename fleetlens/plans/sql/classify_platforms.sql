{_platforms}
