SELECT host, name, coalesce(arg_min(struct_pack(c := host_class), line_no).c, '3.0') AS host_class, min(line_no) AS line_no
FROM ({_rosters}) r WHERE kind = 'class' GROUP BY host, name
