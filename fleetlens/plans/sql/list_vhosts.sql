{_vhosts}
