SELECT utility, path, modified_at
FROM snapshot_files JOIN utility_profiles ON starts_with(path, snapshot_folder || '/')
WHERE regexp_full_match(path[length(snapshot_folder) + 2:], '[^/]*\.csv')
QUALIFY row_number() OVER (PARTITION BY utility ORDER BY modified_at DESC, path DESC) = 1
