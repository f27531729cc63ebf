FROM {_lines} WHERE is_anchor
