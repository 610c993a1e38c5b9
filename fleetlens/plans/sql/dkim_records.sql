{_dkimrec}
