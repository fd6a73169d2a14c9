FROM {{member_batch}}
