SELECT msg_offset, CASE WHEN consignee_tel IS NOT NULL THEN substr(consignee_tel, 1, 4) || '*******' END AS masked_tel
FROM order_info
