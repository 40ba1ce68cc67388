{{column_facts patients}}
UNION ALL
{{column_facts encounters}}
UNION ALL
{{column_facts observations}}
