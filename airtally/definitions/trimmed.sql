regexp_replace($1, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
