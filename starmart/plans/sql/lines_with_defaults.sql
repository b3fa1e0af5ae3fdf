SELECT *, 1::SMALLINT AS qty FROM order_line
