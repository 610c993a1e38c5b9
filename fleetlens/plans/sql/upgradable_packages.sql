{_upgradable}
