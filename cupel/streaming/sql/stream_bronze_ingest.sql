SELECT arrival_no, order_item_id, order_id, line_total, bronze_reason AS quarantine_reason
FROM judged WHERE source_table = 'order_items'
