SELECT * EXCEPT (status, contacts, addresses, is_primary, address_type)
FROM {db}.suppliers
LATERAL VIEW OUTER inline(filter(contacts, contact -> contact.is_primary)) contact
LATERAL VIEW OUTER inline(filter(addresses, address -> address.address_type = 'shipping')) address
WHERE status = 'active'
