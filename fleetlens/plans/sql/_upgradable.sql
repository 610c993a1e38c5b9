SELECT host, name, version, candidate FROM ({_packages}) p
WHERE installed AND candidate IS NOT NULL AND candidate IS DISTINCT FROM version
