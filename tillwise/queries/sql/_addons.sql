FROM {_lines} WHERE is_addon
