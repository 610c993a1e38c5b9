SELECT host,
       list_sort(list_transform(coalesce(sockets, []),
         lambda s: s.proto || ' ' || s.address || ':' || CAST(s.port AS VARCHAR) || ' ' || s.state)) AS sockets,
       len(list_filter(coalesce(sockets, []), lambda s: s.state = 'LISTEN')) AS listen_count
FROM machines
