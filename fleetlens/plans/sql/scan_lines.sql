{_lines}
