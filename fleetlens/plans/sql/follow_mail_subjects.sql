SELECT host, path, seq, ts, cleaned, subject, sender, recipient FROM ({_mail_rows}) m
